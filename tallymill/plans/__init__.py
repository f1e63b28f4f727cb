"""Jobs, organized by business area.

In each area, ``jobs`` has the entry points that read an input directory and return a result or publish
a table. The other modules implement the business logic as DataFrame transformations.
"""
