"""Finding a named query, and the SQL that states what it returns."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache, wraps
from importlib import import_module
from pathlib import Path
from typing import ParamSpec

from pyspark.sql import DataFrame

from subledger.functions.numbers import cast_decimals_to_double

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_QUERIES: dict[str, Callable[..., DataFrame]] = {}
_DEFAULT_OPTIONS: dict[str, object] = {}

Options = ParamSpec("Options")


def query(build: Callable[Options, DataFrame]) -> Callable[Options, DataFrame]:
    """List a function as a named query, and have it return its amounts as doubles."""
    accepted = inspect.signature(build).parameters

    @wraps(build)
    def run(*args: Options.args, **kwargs: Options.kwargs) -> DataFrame:
        defaults = {
            name: value for name, value in _DEFAULT_OPTIONS.items() if name in accepted
        }
        return cast_decimals_to_double(build(*args, **defaults | kwargs))

    _QUERIES[build.__name__] = run
    return run


def set_default_options(**options: object) -> None:
    """Give options, such as the `clock`, once for all later calls of the named queries that take them."""
    _DEFAULT_OPTIONS.update(options)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query, by name."""
    for area in pkgutil.iter_modules([str(_PLANS_DIR)]):
        if area.ispkg:
            import_module(f"{__package__}.{area.name}.queries")
    return dict(sorted(_QUERIES.items()))


@cache
def sql_files() -> dict[str, Path]:
    """The `.sql` files beside the queries, by name."""
    return {path.stem: path for path in _PLANS_DIR.glob("*/*.sql")}


def build_equivalent_sql(name: str) -> str:
    """One DuckDB statement for a `.sql` file, with the files that its `-- uses:` line names as subqueries."""
    texts: dict[str, str] = {}

    def include(part: str) -> None:
        text = sql_files()[part].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                include(used)
        texts.setdefault(part, text)

    include(name)
    subqueries = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in texts.items()
    )
    return f"WITH {subqueries}\nSELECT * FROM {name}"
