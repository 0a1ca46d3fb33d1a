"""DataFrame transformations from stored pages to a screened, formatted table. None of them reads a data source."""
