"""DataFrame-to-DataFrame building blocks of the dockflow jobs."""
