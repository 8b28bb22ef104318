"""Storage for results and intermediate tables. This package never deletes data written by an earlier run."""
