-- The separation labels that record a transfer.
SELECT unnest([
    'Admitted: Transferred to another hospital',
    'Departed: Transferred to another hospital w/out 1st being admitted to hospital transferred from',
    'Departed: for other clinical service location'
]) AS label
