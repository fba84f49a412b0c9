"""DataFrame-to-DataFrame operators of the monthly refresh and its reports."""
