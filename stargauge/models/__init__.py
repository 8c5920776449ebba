"""Rating models, and the jobs that tune, evaluate and apply them."""
