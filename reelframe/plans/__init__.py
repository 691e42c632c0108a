"""Jobs that chain operators, save their results and run end to end."""
