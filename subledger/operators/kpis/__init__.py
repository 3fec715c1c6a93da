"""Trial, funnel and lifetime value metrics by UTC day. A `scope` is an application id as a string, or 'all'."""
