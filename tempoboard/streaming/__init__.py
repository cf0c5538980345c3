"""Structured Streaming jobs that keep published tables up to date between maintenance cycles.

No job uses a watermark. Plays can arrive weeks late or have future timestamps, so a watermark
would drop valid rows. Trailing-window state is expired based on the clock instead. Results do not
depend on arrival order, batch boundaries or restarts.
"""
