"""Forecast evaluation: validation, scoring and loss diagnostics.

A *solution* has the columns ``id`` and ``weight``. *Submissions* have ``submission_name``, ``id`` and
``predicted_weight``, and any number of them are processed in one pass.
"""
