"""DataFrame transformations for each job, shared by batch and streaming."""
