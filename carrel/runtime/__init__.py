"""Working with the cluster: sessions, paths, shared scratch storage and data sizes."""
