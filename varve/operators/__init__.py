"""DataFrame-to-DataFrame transformations, independent of where the data lake is stored."""
