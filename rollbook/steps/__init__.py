"""Registry-specific pipeline steps shared by batch and streaming jobs."""
