"""Per-subscription facts, and the churn, refund, retention and behaviour reports built on them."""
