"""Generic DataFrame operators that Spark lacks, designed so that key skew cannot stall a job."""
