"""Transaction ledger operators that classify, deduplicate, enrich, repair and audit both payment feeds."""
