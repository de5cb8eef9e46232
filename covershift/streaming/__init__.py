"""Structured Streaming checks that run as deliveries arrive.

Late data must never be dropped, so no monitor sets a watermark. Each monitor resumes from the
checkpoint in its output folder, and replaying a batch after a restart is idempotent.
"""
