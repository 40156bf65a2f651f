"""Streaming jobs whose output does not depend on input order, batch boundaries or restarts.

Arbitrarily late data is accepted, so no watermark could bound a state store. State for each bar or
prediction is therefore kept in tables, and each micro-batch reads only the part it affects. Every
table is upserted with the batch ID, so replaying a batch is idempotent.

A job takes a streaming DataFrame, for example from :func:`barflow.sources.readers.read_stream`.
Jobs that clean bars also accept a :class:`~barflow.streaming.landing.LandingSource` of validated
files. By default, a job processes all available data, stops and returns its table. If ``every`` is
set to a trigger interval such as ``"1 minute"``, it keeps running.
"""
