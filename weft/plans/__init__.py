"""End-to-end jobs. Each module holds DataFrame-to-DataFrame functions for
one domain and ``run_<job>(spark, data_dir)`` entry points that read the
input tables from ``data_dir`` and return the job's result."""
