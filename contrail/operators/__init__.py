"""DataFrame-to-DataFrame transformations. Input tables and the current time are passed as arguments."""
