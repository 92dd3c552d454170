"""Structured Streaming jobs: ingest, running statistics, current ratings, live leaderboard, request serving."""
