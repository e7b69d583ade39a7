"""Schema-enforced reads of inputs, and atomic writes so that readers never see partial output."""
