"""Monthly recurring revenue (MRR), both as supplied and as rebuilt from events."""
