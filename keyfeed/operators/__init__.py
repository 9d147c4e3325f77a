"""DataFrame -> DataFrame operators: parsing, flattening, merging, reports and profiling."""
