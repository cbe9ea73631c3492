"""Batch jobs, with one package per subject area.

In each package, ``jobs`` holds the entry points: they take a session and a source, read and write
tables, and return their result. The other modules contain DataFrame transformations. Each ``.sql``
file is the reference query for the job of the same name, and the tests check the job against it.
"""
