"""Column functions shared by the operators: label vocabularies and exact rounding."""
