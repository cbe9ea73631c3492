"""Teacher headcounts, staffing gaps and mobility."""
