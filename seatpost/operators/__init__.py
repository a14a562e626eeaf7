"""DataFrame transformations. They take no file paths and never read the system clock."""
