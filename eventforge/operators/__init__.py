"""DataFrame -> DataFrame transformations.  None of them collects data to the
driver, and all work on batch and streaming inputs unless noted."""
