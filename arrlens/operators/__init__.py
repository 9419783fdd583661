"""DataFrame -> DataFrame operators of the revenue model, checks and reports."""
