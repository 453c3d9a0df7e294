"""Column functions: text cleanup, prompt rendering, target policies, JSON facts."""
