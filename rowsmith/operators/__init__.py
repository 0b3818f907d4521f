"""DataFrame operators that carry logic beyond a single Spark call."""
