SELECT designation, sqrt(w1sigmpro * w1sigmpro + w4sigmpro * w4sigmpro) AS excess_error FROM {{cuts_passed}}
