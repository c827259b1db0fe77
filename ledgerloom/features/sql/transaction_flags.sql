SELECT transaction_id, is_direct_deposit, is_nsf, is_nsf_whole_word, is_debit_swipe
FROM ${labelled_transactions}
