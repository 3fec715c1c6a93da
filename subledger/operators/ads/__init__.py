"""Ad spend and return on ad spend (ROAS) by daily install cohort."""
