"""Named queries over a dataset folder, end-to-end jobs, join helpers and reference SQL."""
