"""Jobs: the stored layers of the order job and named jobs over a folder of raw exports."""
