"""Reusable column expressions. All run inside the JVM except ``html_unescape``."""
