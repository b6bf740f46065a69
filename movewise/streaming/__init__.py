"""Structured Streaming versions of the intake, matching and survey-merge jobs."""
