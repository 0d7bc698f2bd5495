"""Run tracking: experiments, runs, params and metrics as tables."""
