"""DataFrame-to-DataFrame operators, designed to be chained with ``DataFrame.transform``."""
