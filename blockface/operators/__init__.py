"""DataFrame -> DataFrame steps of the yearly segment report and its diagnostics."""
