"""Age-wise returns: headcounts by class and age, with age as a string and one column per sex."""
