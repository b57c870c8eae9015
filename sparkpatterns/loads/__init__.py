"""Repeatable loads: tables that later runs extend and correct, whatever order rows arrive in."""
