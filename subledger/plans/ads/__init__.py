"""Ad spend and ad return queries."""
