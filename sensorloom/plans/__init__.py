"""Declarative jobs: parsing job definitions and scripts, binding their SQL, and deploying them."""
