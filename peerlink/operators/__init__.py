"""DataFrame -> DataFrame steps of the index build and its reports."""
