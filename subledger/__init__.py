"""Revenue ledger and subscription analytics on PySpark.

Each layer imports only from the layers listed before it:

- `functions`: column expressions and shared event and transaction definitions.
- `sources`, `storage`: declared schemas, payload parsers and committed Parquet tables.
- `operators`, `models`: DataFrame transformations.
- `jobs`, `streaming`: restartable batch and streaming jobs that update tables.
- `plans`, `cli`: named queries over a directory of input tables, and the command-line interface.
"""

from subledger.clock import Clock
from subledger.session import build_session

__all__ = ["Clock", "build_session"]
