"""Readers for the message subscription, the target table and the elevation grid."""
