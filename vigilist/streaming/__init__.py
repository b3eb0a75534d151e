"""Structured Streaming jobs for incoming messages, screening hits and feed names.

Each job takes streaming DataFrames and a folder for its table and checkpoint. It can be stopped at
any point and restarted from the same folder without losing or duplicating rows.
"""
