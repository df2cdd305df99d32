"""Loading and validating the raw inputs: sales loads, CSV feed lines and run documents."""
