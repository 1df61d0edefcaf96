"""DataFrame-to-DataFrame transformations; each composes Spark built-ins and is usable with
``DataFrame.transform``."""
