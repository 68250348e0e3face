"""Reports, audits and batch jobs composed from the operators."""
