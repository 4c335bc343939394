"""Preparation of training text: language, duplicates, decontamination, tokens, scans."""
