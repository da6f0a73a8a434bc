"""Column expressions shared by the jobs: text cleaning, times, steps, ratios."""
