"""Batch jobs. Each chains operators, runs its checks and writes named tables to a store."""
