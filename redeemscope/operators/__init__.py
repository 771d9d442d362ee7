"""DataFrame -> DataFrame steps of the valuation pipeline."""
