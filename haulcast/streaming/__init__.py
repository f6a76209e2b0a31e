"""Structured Streaming jobs.

Bookings can arrive years late, so no job sets a watermark: late data is never dropped, and results do not depend
on micro-batch boundaries. Every job resumes from its checkpoint without losing or duplicating rows.
"""
