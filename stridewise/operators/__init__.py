"""DataFrame-to-DataFrame operators of the award job."""
