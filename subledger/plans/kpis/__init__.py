"""Trial, funnel and lifetime value queries."""
