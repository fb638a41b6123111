"""DataFrame -> DataFrame operators of the equity workload."""
