"""DataFrame -> DataFrame building blocks of the fault and downtime jobs."""
