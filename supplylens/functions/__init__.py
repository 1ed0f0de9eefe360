"""Column builders shared by the jobs: calendar columns, ids, amounts, classification, ratios."""
