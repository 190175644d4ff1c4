"""Multi-stage plans: prepare person tables, train and select, score, report.

Stages write their tables under the session's shared checkpoint folder; a
stage whose output is complete is read back instead of recomputed, which
both cuts long lineages and lets a stopped run resume.
"""
