"""The yearly cleaning job, its stages and its reports, built from the operators."""
