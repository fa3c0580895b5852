"""DataFrame-to-DataFrame operators over the long readings layout.

Every grouping, window and join key starts with ``site_id, place``, so one job covers all places.
"""
