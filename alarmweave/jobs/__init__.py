"""End-to-end batch jobs that read raw export files and write results to output directories."""
