"""DataFrame -> DataFrame operators: cleaning, as-of conversion, reports,
profiling probes, rate handling, monitoring, sketches and identity resolution."""
